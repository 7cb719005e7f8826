"""DataFrame operators: features, cohort statistics, sampling, preparation, forest and evaluation."""
