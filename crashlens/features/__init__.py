"""Feature preprocessing that is fitted on training data and can then be applied to any dataset."""
