"""Job specs, user-function binding, spec transforms and the pipelines."""
