"""The sales model and the jobs that build, check and extend its warehouse."""
