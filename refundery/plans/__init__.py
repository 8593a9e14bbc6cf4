"""Load pipelines from raw responses through bronze, silver and gold to the serving table."""
