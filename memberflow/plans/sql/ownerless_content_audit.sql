SELECT nid, type, title, created FROM node WHERE uid = 0
