"""Rating, prediction and imputation models fitted on the archive."""
