"""The jobs as DataFrame transforms: cleaning, reports, analytics, approximate summaries, network, models, pipeline."""
