"""Report plans over the exports, from evidence up to clusters."""
