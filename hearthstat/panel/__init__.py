"""The price panel (observations joined to regions and indicators), its checks and its exports."""
