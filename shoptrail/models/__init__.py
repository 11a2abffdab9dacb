"""User, product, revenue and session models. No model is trained on rows past its cutoff."""
