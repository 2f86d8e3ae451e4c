"""Statistical and machine learning models: PCA, clustering, churn, demand and header matching."""
