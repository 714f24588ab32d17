"""Training data, feature selection and models. Rows stay on the executors; only summaries and models are collected."""
