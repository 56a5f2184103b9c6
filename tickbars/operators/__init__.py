"""DataFrame -> DataFrame operators of the tick-to-bar job."""
