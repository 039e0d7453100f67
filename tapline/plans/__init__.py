"""Jobs over the lake: land, type, aggregate, publish and query the layers."""
