"""Where corpus data comes from and where results live: line tables, text folders, keyed stores."""
