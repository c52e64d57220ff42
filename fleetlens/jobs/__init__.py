"""Jobs that load and maintain a namespace: Bronze, Silver, Gold and the truck register."""
