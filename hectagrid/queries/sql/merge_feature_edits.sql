SELECT layer_name, fid, change, geom.kind AS kind, geom.srid AS srid,
       coalesce(len(points), 0) AS vertices,
       list_min([v.x FOR v IN points]) AS xmin, list_min([v.y FOR v IN points]) AS ymin,
       list_max([v.x FOR v IN points]) AS xmax, list_max([v.y FOR v IN points]) AS ymax,
       score, amount
FROM (SELECT *, flatten(flatten(geom.components)) AS points FROM edited_features)
