"""Column functions applied to whole tables: names, codes, dates, blobs, sidecars."""
