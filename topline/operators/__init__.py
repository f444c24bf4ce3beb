"""DataFrame operators of the weekly and quarterly reports. None of them triggers an action."""
