"""DataFrame -> DataFrame building blocks of the silver, quality and gold layers and the measures."""
