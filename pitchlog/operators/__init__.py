"""DataFrame -> DataFrame operators that make up the page, store and calendar jobs."""
