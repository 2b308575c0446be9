"""Models of user behaviour, trained on the cluster from the same exports as the reports."""
