"""MLlib pipelines: the price regression and the flight-delay classifier."""
