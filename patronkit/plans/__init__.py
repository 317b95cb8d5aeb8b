"""End-to-end pipelines that read sources, build profiles and deliver them."""
