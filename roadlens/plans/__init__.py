"""Jobs: building, refreshing and publishing the model, and ad-hoc SQL."""
