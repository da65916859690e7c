"""Statistical models of the game catalogue and player activity, with distributed training and inference."""
