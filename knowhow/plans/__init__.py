"""Stage runs (preprocess, replays, export) and the named jobs built from them."""
