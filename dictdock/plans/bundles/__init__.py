"""Jobs and reports on unpacked bundles: the CSV tables and descriptors produced by earlier conversions."""
