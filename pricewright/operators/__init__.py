"""DataFrame-to-DataFrame steps composed by the jobs with ``DataFrame.transform``."""
