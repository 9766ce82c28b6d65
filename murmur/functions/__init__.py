"""Column-expression building blocks: text, stemming, lexicons, windows."""
