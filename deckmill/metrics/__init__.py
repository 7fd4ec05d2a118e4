"""The metric layer: named dimensions and measures over the warehouse."""
