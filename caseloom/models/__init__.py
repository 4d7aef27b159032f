"""Models fitted to the records: risk factors, forecasting, imputation and segmentation."""
