"""Models trained on deliveries and claims."""
