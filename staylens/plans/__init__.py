"""Report plans: DataFrame -> DataFrame functions over the on-the-books fact."""
