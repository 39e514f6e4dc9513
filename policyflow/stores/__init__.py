"""Target stores the loads write to."""
