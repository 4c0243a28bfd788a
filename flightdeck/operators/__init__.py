"""DataFrame transforms: cleaning, reports, streaks, features, models and messages."""
