"""Reports on clicks, feeds and topics, implemented as DataFrame transformations."""
