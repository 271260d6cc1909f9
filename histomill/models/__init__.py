"""The networks that tasks evaluate: tile extractors and the models that classify a bag."""
