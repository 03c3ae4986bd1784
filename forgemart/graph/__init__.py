"""Graph analytics on users, repositories and forks."""
