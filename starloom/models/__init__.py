"""Models for identity resolution, category and amount prediction, and customer segmentation."""
