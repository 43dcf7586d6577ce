"""Write results so that an interrupted run is never mistaken for a completed one."""
