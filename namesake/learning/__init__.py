"""Match models trained on clerical review labels or, unsupervised, on unlabelled pairs."""
