SELECT * FROM hotspots
