"""Jobs and reports on the loaded provider and tariff dictionaries, which are versioned by release."""
