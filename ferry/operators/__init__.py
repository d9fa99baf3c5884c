"""DataFrame -> DataFrame operators: ranking, decoding, relating and table changes."""
