"""Models of household and banner behaviour, trained on the cluster with MLlib or with aggregates."""
