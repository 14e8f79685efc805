"""Sales reports built on the star schema: summaries, rankings, the weekly report and the dashboard."""
