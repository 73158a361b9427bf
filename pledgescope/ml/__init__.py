"""Text vectors, the campaign-success model and its attributions (Spark MLlib)."""
