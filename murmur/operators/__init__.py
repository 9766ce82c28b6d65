"""DataFrame-to-DataFrame operators over posts, facts and messages."""
