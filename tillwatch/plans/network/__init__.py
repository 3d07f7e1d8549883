"""Store relationships: customer identity resolution and chain hierarchies."""
