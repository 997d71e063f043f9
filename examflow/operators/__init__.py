"""DataFrame -> DataFrame operators of the exam pipeline."""
