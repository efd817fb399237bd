"""Product reviews: export, tokenisation, entity extraction and sentiment analysis."""
