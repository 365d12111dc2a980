"""Customer segmentation: purchases, recency-frequency-monetary (RFM) scores, segments and reports."""
