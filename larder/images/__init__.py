"""Food image indexing, preprocessing, feature extraction and classification."""
