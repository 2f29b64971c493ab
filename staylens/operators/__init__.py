"""DataFrame operators shared by the reports: the on-the-books fact, grids, top-N, pivots."""
