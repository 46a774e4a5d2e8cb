"""Bootstrap, load, audit and compact the star schema."""
