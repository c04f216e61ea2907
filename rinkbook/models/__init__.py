"""Statistical models of wins, goals and team strength, and the backtests built on them."""
