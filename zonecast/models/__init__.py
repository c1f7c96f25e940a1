"""Models fitted on the tables: return forecasting, fair price estimation and zone segmentation."""
