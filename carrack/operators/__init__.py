"""DataFrame-to-DataFrame operators: trade, statistics-office files,
covariates, panel, baseline statistics, features, model and evaluation."""
