"""DataFrame -> DataFrame operators of the activity and preference families."""
