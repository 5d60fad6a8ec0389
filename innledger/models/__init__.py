"""Statistical models of turnover, ratings and market segments."""
