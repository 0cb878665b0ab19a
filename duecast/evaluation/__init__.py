"""Model evaluation: exact curve metrics, threshold selection, champion selection and business impact."""
