"""End-to-end jobs.  Each takes a session and the folder holding the input
tables (plus keyword parameters with the season's defaults) and returns a
DataFrame; jobs whose purpose includes writing a table also write it below
the shared work folder (see :mod:`courtline.session`)."""
