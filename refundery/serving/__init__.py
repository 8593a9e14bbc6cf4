"""Publishing gold data to consumers and maintaining the serving table."""
