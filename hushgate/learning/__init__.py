"""Machine learning models trained on messages, block events and moderator labels."""
