"""Model behaviour analytics: chat, votes, night actions, player knowledge and usage cost."""
