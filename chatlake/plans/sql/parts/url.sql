('(?:https?://|www\.)[^' || ${parts/white_space} || ']+')
