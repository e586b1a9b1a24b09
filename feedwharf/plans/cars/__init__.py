"""Jobs that process the car deliveries and car tables."""
