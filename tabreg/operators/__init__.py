"""DataFrame operators of the workflow: splits, profiling, features, learners, blends and logs."""
